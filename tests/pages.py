"""Builders of landed page rows for tests (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

BASE_RECORD = {
    "id": "7B-HEDGEROW",
    "title": "Counting hedgerow birds by ear",
    "status": "Active",
    "leadFunder": "Meadow Fund",
    "grantCategory": "Pilot Study",
    "abstractText": "Recorders in forty hedges feed a neural network that names the singer.",
    "techAbstractText": "Spectrograms pass through a PyTorch encoder; CUDA kernels keep up with dawn.",
    "potentialImpact": "Wardens without machine learning or deep learning skills can run a census.",
    "start": 1714521600000,
    "end": 1756598400000,
}
LANDED = dt.datetime(2026, 12, 7, 6, 0, tzinfo=dt.timezone.utc)
PAGE_SCHEMA = "file_path string, cache string, page_num long, landed_at timestamp, body string"


def record(**changes) -> dict:
    out = dict(BASE_RECORD)
    for key, value in changes.items():
        if value is _DROP:
            out.pop(key, None)
        else:
            out[key] = value
    return out


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def page_body(records: list, page: int = 1, total_pages: int = 1, **envelope) -> str:
    doc = {"page": page, "size": 20, "totalPages": total_pages, "totalSize": len(records), "project": records}
    for key, value in envelope.items():
        if value is _DROP:
            doc.pop(key, None)
        else:
            doc[key] = value
    return json.dumps(doc, indent=2)


def page_rows(bodies: list[str], cache: str = "full", start: int = 1) -> list[tuple]:
    return [
        (f"{cache}/page_{n:04d}.json", cache, n, LANDED, body) for n, body in enumerate(bodies, start=start)
    ]


def pages_df(spark, bodies: list[str], cache: str = "full", start: int = 1):
    return spark.createDataFrame(page_rows(bodies, cache, start), PAGE_SCHEMA)


def taxonomy_df(spark, pairs: list[tuple[str, str]]):
    return spark.createDataFrame([(k, c, i) for i, (c, k) in enumerate(pairs)], "keyword string, category string, position int")


# The tagging taxonomy of the tests: (category, keyword) in list order.
TEST_TAXONOMY = [
    ("ML_AI", "machine learning"), ("ML_AI", "deep learning"), ("ML_AI", "neural network"), ("ML_AI", "pytorch"),
    ("ML_AI", "bert"), ("ML_AI", "stable diffusion"), ("ML_AI", "diffusion model"),
    ("HPC_Simulation", "mpi"), ("HPC_Simulation", "cuda"), ("HPC_Simulation", "slurm"),
    ("Cloud_Infrastructure", "aws"), ("Cloud_Infrastructure", "kubernetes"), ("Cloud_Infrastructure", "cloud"),
    ("Cloud_Infrastructure", "hybrid cloud"),
]
