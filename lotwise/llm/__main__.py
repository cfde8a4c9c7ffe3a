"""``python -m lotwise.llm JOB DATA`` runs one of the corpus jobs."""

from lotwise.cli import main
from lotwise.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
