"""Jobs for transaction files: CSV with headers, schema drift, and late or corrected records."""
