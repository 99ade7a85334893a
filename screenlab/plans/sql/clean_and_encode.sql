WITH k AS (SELECT coalesce(CAST(TCGA_DESC AS VARCHAR), 'UNKNOWN') AS TCGA_DESC, coalesce(CAST(MSI_STATUS AS VARCHAR), 'UNKNOWN') AS MSI_STATUS, coalesce(CAST(TISSUE_DESCRIPTOR_1 AS VARCHAR), 'UNKNOWN') AS TISSUE_DESCRIPTOR_1, coalesce(CAST(TISSUE_DESCRIPTOR_2 AS VARCHAR), 'UNKNOWN') AS TISSUE_DESCRIPTOR_2, coalesce(CAST(GROWTH_PROPERTIES AS VARCHAR), 'UNKNOWN') AS GROWTH_PROPERTIES, coalesce(CAST(SCREEN_MEDIUM AS VARCHAR), 'UNKNOWN') AS SCREEN_MEDIUM, coalesce(CAST(TARGET AS VARCHAR), 'UNKNOWN') AS TARGET, coalesce(CAST(TARGET_PATHWAY AS VARCHAR), 'UNKNOWN') AS TARGET_PATHWAY, LN_IC50 FROM screen_wide WHERE TCGA_DESC IS NOT NULL AND TCGA_DESC IS DISTINCT FROM 'UNCLASSIFIED' AND NOT (MSI_STATUS IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_1 IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_2 IS NOT DISTINCT FROM 'UNKNOWN' AND GROWTH_PROPERTIES IS NOT DISTINCT FROM 'UNKNOWN' AND SCREEN_MEDIUM IS NOT DISTINCT FROM 'UNKNOWN')),
v_TCGA_DESC AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TCGA_DESC AS v FROM k)), v_MSI_STATUS AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT MSI_STATUS AS v FROM k)), v_TISSUE_DESCRIPTOR_1 AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TISSUE_DESCRIPTOR_1 AS v FROM k)), v_TISSUE_DESCRIPTOR_2 AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TISSUE_DESCRIPTOR_2 AS v FROM k)), v_GROWTH_PROPERTIES AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT GROWTH_PROPERTIES AS v FROM k)), v_SCREEN_MEDIUM AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT SCREEN_MEDIUM AS v FROM k)), v_TARGET AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TARGET AS v FROM k)), v_TARGET_PATHWAY AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT TARGET_PATHWAY AS v FROM k))
SELECT k.TCGA_DESC, k.MSI_STATUS, k.TISSUE_DESCRIPTOR_1, k.TISSUE_DESCRIPTOR_2, k.GROWTH_PROPERTIES, k.SCREEN_MEDIUM, k.TARGET, k.TARGET_PATHWAY, v_TCGA_DESC.code AS TCGA_DESC_enc, v_MSI_STATUS.code AS MSI_STATUS_enc, v_TISSUE_DESCRIPTOR_1.code AS TISSUE_DESCRIPTOR_1_enc, v_TISSUE_DESCRIPTOR_2.code AS TISSUE_DESCRIPTOR_2_enc, v_GROWTH_PROPERTIES.code AS GROWTH_PROPERTIES_enc, v_SCREEN_MEDIUM.code AS SCREEN_MEDIUM_enc, v_TARGET.code AS TARGET_enc, v_TARGET_PATHWAY.code AS TARGET_PATHWAY_enc, k.LN_IC50
FROM k JOIN v_TCGA_DESC ON k.TCGA_DESC = v_TCGA_DESC.v JOIN v_MSI_STATUS ON k.MSI_STATUS = v_MSI_STATUS.v JOIN v_TISSUE_DESCRIPTOR_1 ON k.TISSUE_DESCRIPTOR_1 = v_TISSUE_DESCRIPTOR_1.v JOIN v_TISSUE_DESCRIPTOR_2 ON k.TISSUE_DESCRIPTOR_2 = v_TISSUE_DESCRIPTOR_2.v JOIN v_GROWTH_PROPERTIES ON k.GROWTH_PROPERTIES = v_GROWTH_PROPERTIES.v JOIN v_SCREEN_MEDIUM ON k.SCREEN_MEDIUM = v_SCREEN_MEDIUM.v JOIN v_TARGET ON k.TARGET = v_TARGET.v JOIN v_TARGET_PATHWAY ON k.TARGET_PATHWAY = v_TARGET_PATHWAY.v
