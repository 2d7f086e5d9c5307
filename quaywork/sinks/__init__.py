"""Writers: catalog tables and text exports."""
