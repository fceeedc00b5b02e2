"""Mobile device location jobs: location log ingestion, the daily export, and movement between cities."""
