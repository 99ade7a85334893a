SELECT * FROM screen_raw WHERE TCGA_DESC IS DISTINCT FROM 'UNCLASSIFIED'
