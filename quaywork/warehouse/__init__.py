"""Cross-table jobs: dataset copies, profiling, random test data and warehouse-dialect SQL."""
