SELECT DISTINCT instrument_id FROM wells
