-- Reference depths in centimetres, tagged with the auxiliary site and source.
SELECT campaign, obs_date AS date, depth_in * 2.54 AS true_snow_depth_cm,
       CAST(9999 AS BIGINT) AS site_id, '2024_reference' AS source_file
FROM reference_depths
