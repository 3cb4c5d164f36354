"""Test double for ``redis`` and ``psycopg`` that records requests in the directory given as the connection URL."""

import pickle
import time
import uuid
from pathlib import Path


class RecordingClient:
    """Fake client that implements the connection, cursor and pipeline interfaces."""

    def __init__(self, url: str):
        self.folder, self.pending = Path(url), []

    def __enter__(self):
        return self

    def __exit__(self, *error):
        self.commit()

    def cursor(self):
        return self

    def pipeline(self, transaction: bool):
        return self

    def set(self, key: str, value: str, pxat: int) -> None:
        self.pending.append((key, value, pxat))

    def execute(self, statement: str | None = None) -> None:
        self.executemany(statement, [()] if statement else [])

    def executemany(self, statement: str, rows) -> None:
        self.pending += [(statement, row) for row in rows]

    def commit(self) -> None:
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{time.time_ns()}-{uuid.uuid4()}").write_bytes(
            pickle.dumps(self.pending)
        )
        self.pending = []


def get_recorded_requests(url: str) -> list[tuple]:
    """Return all recorded requests, oldest first."""
    return [
        request
        for file in sorted(Path(url).iterdir())
        for request in pickle.loads(file.read_bytes())
    ]


from_url = connect = RecordingClient
