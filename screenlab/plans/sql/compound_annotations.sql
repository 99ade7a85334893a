SELECT r.*, c.TARGET AS COMPOUND_TARGET, c.TARGET_PATHWAY AS COMPOUND_TARGET_PATHWAY,
       c.SCREENING_SITE AS COMPOUND_SCREENING_SITE, c.DRUG_ID IS NOT NULL AS annotated
FROM screen_raw r LEFT JOIN compounds c ON r.DRUG_ID = c.DRUG_ID
