SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY NLME_CURVE_ID ORDER BY NLME_RESULT_ID DESC NULLS LAST, DATASET DESC NULLS LAST, COSMIC_ID DESC NULLS LAST, CELL_LINE_NAME DESC NULLS LAST, SANGER_MODEL_ID DESC NULLS LAST, TCGA_DESC DESC NULLS LAST, DRUG_ID DESC NULLS LAST, DRUG_NAME DESC NULLS LAST, PUTATIVE_TARGET DESC NULLS LAST, PATHWAY_NAME DESC NULLS LAST, COMPANY_ID DESC NULLS LAST, WEBRELEASE DESC NULLS LAST, MIN_CONC DESC NULLS LAST, MAX_CONC DESC NULLS LAST, LN_IC50 DESC NULLS LAST, AUC DESC NULLS LAST, RMSE DESC NULLS LAST, Z_SCORE DESC NULLS LAST) AS rn
  FROM screen_raw WHERE NLME_CURVE_ID IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM screen_raw WHERE NLME_CURVE_ID IS NULL
