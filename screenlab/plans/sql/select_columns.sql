SELECT TCGA_DESC, PATHWAY_NAME, LN_IC50 FROM screen_raw
