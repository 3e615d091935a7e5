"""Run a corpus job from the command line: ``python -m foldwise.llm JOB DATA_DIR [OUTPUT_DIR]``."""

from foldwise.__main__ import main
from foldwise.llm import jobs

if __name__ == "__main__":
    tables = ("document_", "embedding_", "conversation_")
    main(
        jobs={name: job for name, job in vars(jobs).items() if name.startswith(tables)}
    )
