"""In-memory fake FTP and HTTP clients that never open a socket."""

from __future__ import annotations

import ftplib
import io
import sys
from contextlib import nullcontext
from dataclasses import dataclass, field
from types import SimpleNamespace

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeFtp:
    """Fake FTP client. `failures` maps each path to how many transfers fail before one succeeds."""

    files: dict[str, bytes]
    stamps: dict[str, str] = field(default_factory=dict)
    failures: dict[str, int] = field(default_factory=dict)
    account: tuple[str, ...] = ()
    unreachable: tuple[str, ...] = ()
    n_connections: int = 0
    _transfer: tuple[io.BytesIO, int] | None = None

    def __call__(self) -> FakeFtp:
        return self

    def connect(self, host: str, port: int, timeout: float) -> None:
        if host in self.unreachable:
            raise ConnectionRefusedError("refused by the test")
        self.n_connections += 1

    def login(self, *credentials: str) -> None:
        if credentials != self.account:
            raise ftplib.error_perm("530 Login incorrect")

    def voidcmd(self, command: str) -> str:
        verb, _, path = command.partition(" ")
        if verb == "MDTM":
            self.size(path)
        return f"213 {self.stamps.get(path, '20200101000000')}.123"

    def size(self, path: str) -> int:
        if path not in self.files:
            raise ftplib.error_perm("550 No such file")
        return len(self.files[path])

    def transfercmd(self, command: str, rest: int | None) -> nullcontext:
        path = command.removeprefix("RETR ")
        size = self.size(path)
        if self.failures.get(path):
            self.failures[path] -= 1
            raise ConnectionResetError("reset by the test")
        stream = io.BytesIO(self.files[path])
        stream.seek(rest or 0)
        self._transfer = stream, size
        return nullcontext(SimpleNamespace(makefile=lambda mode: nullcontext(stream)))

    def voidresp(self) -> None:
        stream, size = self._transfer
        if stream.tell() < size:
            raise ftplib.error_temp("426 Transfer aborted")

    def close(self) -> None:
        self._transfer = None


@dataclass
class FakeWeb:
    """Fake HTTP client. An integer value in `files` is returned as that path's status code."""

    files: dict[str, bytes | int]
    takes_ranges: bool = True
    _response: SimpleNamespace | None = None

    def __call__(self, origin: str, timeout: float) -> FakeWeb:
        return self

    def connect(self) -> None:
        """Do nothing; the fake needs no connection."""

    def request(self, method: str, path: str, headers: dict[str, str]) -> None:
        content = self.files.get(path, 404)
        status, body = (
            (content, b"error page") if isinstance(content, int) else (200, content)
        )
        if status == 200 and self.takes_ranges and "Range" in headers:
            start, end = headers["Range"].removeprefix("bytes=").split("-")
            partial_body = body[int(start) : int(end) + 1 if end else None]
            status, body = (206, partial_body) if partial_body else (416, b"error page")
        response_headers = {
            "Content-Length": str(len(body)),
            "Last-Modified": "Tue, 02 Aug 2022 03:04:05 GMT",
        }
        payload = body if method == "GET" else b""
        self._response = SimpleNamespace(
            status=status, headers=response_headers, read=lambda: payload
        )

    def getresponse(self) -> SimpleNamespace:
        return self._response

    def close(self) -> None:
        self._response = None
