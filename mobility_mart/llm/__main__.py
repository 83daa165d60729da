"""``python -m mobility_mart.llm JOB FOLDER`` runs one corpus job."""

from mobility_mart.cli import offer
from mobility_mart.llm.jobs import JOBS

offer("python -m mobility_mart.llm", JOBS)
