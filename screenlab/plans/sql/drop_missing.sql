SELECT * FROM screen_raw WHERE TCGA_DESC IS NOT NULL AND LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)
