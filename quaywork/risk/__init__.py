"""Risk result processing: profit and loss per job and scenario, plus job, book and factor data."""
