SELECT * FROM merged_wells
