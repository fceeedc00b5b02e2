"""Entry point for the corpus jobs: ``python -m leaktrace.llm JOB DATA_DIR``."""

from leaktrace.cli import main
from leaktrace.llm import jobs

if __name__ == "__main__":
    main(offered=jobs, description="Prepare pages and documents as training data.")
