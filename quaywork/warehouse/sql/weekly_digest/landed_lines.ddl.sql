CREATE EXTERNAL TABLE landed_lines (line STRING)
TYPE text
TBLPROPERTIES '{"format": "lines"}'
LOCATION
