"""Run a job: ``python -m talkshelf JOB DATA_DIR``, or pass this file to ``spark-submit``."""

from talkshelf.cli import main

if __name__ == "__main__":
    main()
