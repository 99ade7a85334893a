SELECT COSMIC_ID, DRUG_ID, LN_IC50, AUC, Z_SCORE FROM screen_wide
