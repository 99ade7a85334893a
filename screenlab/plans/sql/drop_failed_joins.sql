SELECT * FROM screen_wide WHERE NOT (MSI_STATUS IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_1 IS NOT DISTINCT FROM 'UNKNOWN' AND TISSUE_DESCRIPTOR_2 IS NOT DISTINCT FROM 'UNKNOWN' AND GROWTH_PROPERTIES IS NOT DISTINCT FROM 'UNKNOWN' AND SCREEN_MEDIUM IS NOT DISTINCT FROM 'UNKNOWN')
