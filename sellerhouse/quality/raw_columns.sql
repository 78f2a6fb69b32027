SELECT table_name, column_name, data_type FROM information_schema.columns
WHERE table_name LIKE 'raw_%' AND table_name <> 'raw_geolocation'
