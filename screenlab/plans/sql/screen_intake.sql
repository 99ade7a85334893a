SELECT DISTINCT * FROM screen_raw WHERE LN_IC50 IS NOT NULL AND NOT isnan(LN_IC50)
