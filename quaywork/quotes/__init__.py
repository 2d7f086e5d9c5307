"""Motor insurance quote jobs: table replication, test data generation and purchase scoring."""
