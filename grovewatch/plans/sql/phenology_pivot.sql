SELECT CAST(province_id AS BIGINT) AS province_id, CAST(year(peak_date) AS INTEGER) AS year,
  max(CASE WHEN index_name = 'NDVI' THEN greenup_date END) AS NDVI_greenup_date,
  max(CASE WHEN index_name = 'NDVI' THEN peak_date END) AS NDVI_peak_date,
  max(CASE WHEN index_name = 'NDVI' THEN CAST(peak_value AS DOUBLE) END) AS NDVI_peak_value,
  max(CASE WHEN index_name = 'NDVI' THEN senescence_date END) AS NDVI_senescence_date,
  max(CASE WHEN index_name = 'NDVI' THEN season_length_days END) AS NDVI_season_length_days,
  max(CASE WHEN index_name = 'NDVI' THEN CAST(integral_auc AS DOUBLE) END) AS NDVI_integral_auc,
  max(CASE WHEN index_name = 'NDVI' THEN CAST(min_value AS DOUBLE) END) AS NDVI_min_value,
  max(CASE WHEN index_name = 'NDVI' THEN CAST(max_value AS DOUBLE) END) AS NDVI_max_value,
  max(CASE WHEN index_name = 'NDRE' THEN greenup_date END) AS NDRE_greenup_date,
  max(CASE WHEN index_name = 'NDRE' THEN peak_date END) AS NDRE_peak_date,
  max(CASE WHEN index_name = 'NDRE' THEN CAST(peak_value AS DOUBLE) END) AS NDRE_peak_value,
  max(CASE WHEN index_name = 'NDRE' THEN senescence_date END) AS NDRE_senescence_date,
  max(CASE WHEN index_name = 'NDRE' THEN season_length_days END) AS NDRE_season_length_days,
  max(CASE WHEN index_name = 'NDRE' THEN CAST(integral_auc AS DOUBLE) END) AS NDRE_integral_auc,
  max(CASE WHEN index_name = 'NDRE' THEN CAST(min_value AS DOUBLE) END) AS NDRE_min_value,
  max(CASE WHEN index_name = 'NDRE' THEN CAST(max_value AS DOUBLE) END) AS NDRE_max_value,
  max(CASE WHEN index_name = 'EVI' THEN greenup_date END) AS EVI_greenup_date,
  max(CASE WHEN index_name = 'EVI' THEN peak_date END) AS EVI_peak_date,
  max(CASE WHEN index_name = 'EVI' THEN CAST(peak_value AS DOUBLE) END) AS EVI_peak_value,
  max(CASE WHEN index_name = 'EVI' THEN senescence_date END) AS EVI_senescence_date,
  max(CASE WHEN index_name = 'EVI' THEN season_length_days END) AS EVI_season_length_days,
  max(CASE WHEN index_name = 'EVI' THEN CAST(integral_auc AS DOUBLE) END) AS EVI_integral_auc,
  max(CASE WHEN index_name = 'EVI' THEN CAST(min_value AS DOUBLE) END) AS EVI_min_value,
  max(CASE WHEN index_name = 'EVI' THEN CAST(max_value AS DOUBLE) END) AS EVI_max_value
FROM phenology_store
WHERE index_name IN ('NDVI', 'NDRE', 'EVI') AND peak_date IS NOT NULL
GROUP BY 1, 2
