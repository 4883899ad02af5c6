"""Reads URLs from inside a task: FTP and web servers, plain paths and Arrow's file systems."""

from __future__ import annotations

import ftplib
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import TypeVar
from urllib.parse import quote, urlsplit

from pyarrow import fs

T = TypeVar("T")

_FTP_FILE_UNAVAILABLE = "550"

# Answers that concern the whole server: it is out of service, or does not accept the login.
_FTP_SERVER_FAULTS = ("421", "530")
_HTTP_SERVER_FAULTS = (401, 407, 502, 503, 504)


class ServerUnavailable(OSError):
    """No file at all can be had from a server."""


def _create_http_connection(origin: str, timeout: float) -> HTTPConnection:
    address = urlsplit(origin)
    connection = HTTPSConnection if address.scheme == "https" else HTTPConnection
    return connection(address.netloc, timeout=timeout)


@dataclass(frozen=True)
class ConnectionConfig:
    """How to reach servers.

    `logins` maps an FTP host to its user and password; other hosts are visited anonymously.
    Logins are never part of a URL, so they stay out of tables, plans and error messages.
    The two client factories can be replaced, for example to go through a proxy.
    """

    logins: Mapping[str, tuple[str, str]] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    attempts: int = 3
    retry_seconds: float = 1.0
    ftp_client: Callable[[], ftplib.FTP] = field(default=ftplib.FTP, repr=False)
    web_client: Callable[[str, float], HTTPConnection] = field(
        default=_create_http_connection, repr=False
    )


class Downloader:
    """One task's connections, each opened once per server and reused.

    Methods raise FileNotFoundError for a missing file. Once all attempts have failed they raise
    ServerUnavailable if the server is to blame, and otherwise OSError.
    """

    def __init__(self, access: ConnectionConfig) -> None:
        self._access = access
        self._servers: dict[str, _FtpClient | _HttpClient | _FileSystemClient] = {}

    def __enter__(self) -> Downloader:
        return self

    def __exit__(self, *exception: object) -> None:
        for server in self._servers.values():
            server.close()

    def read(self, url: str, start: int = 0, length: int | None = None) -> bytes:
        """A file's bytes from `start` on, all of them or at most `length`."""
        return self._attempt(url, lambda server, path: server.read(path, start, length))

    def size(self, url: str) -> int:
        """A file's length."""
        return self._attempt(url, lambda server, path: server.size(path))

    def modified(self, url: str) -> str:
        """The stamp of a file's last change."""
        return self._attempt(url, lambda server, path: server.modified(path))

    def _attempt(self, url: str, action: Callable[..., T], attempt: int = 1) -> T:
        origin, path = _split_url(url)
        try:
            if origin not in self._servers:
                self._servers[origin] = _connect(origin, self._access)
            return action(self._servers[origin], path)
        except FileNotFoundError:
            raise
        except (*ftplib.all_errors, HTTPException, ValueError) as error:
            connected = origin in self._servers
            refused = isinstance(error, ftplib.error_perm)
            if connected and refused and str(error).startswith(_FTP_FILE_UNAVAILABLE):
                raise FileNotFoundError(url) from error
            if connected:
                self._servers.pop(origin).close()
            if (
                refused
                or isinstance(error, ValueError)
                or attempt >= self._access.attempts
            ):
                failure = (
                    ServerUnavailable if _is_server_fault(error, connected) else OSError
                )
                raise failure(f"Cannot read {url}: {error}") from error
        time.sleep(self._access.retry_seconds * 2 ** (attempt - 1))
        return self._attempt(url, action, attempt + 1)


def _is_server_fault(error: Exception, connected: bool) -> bool:
    if not connected:
        # An address that makes no sense is the fault of the line that lists it.
        return not isinstance(error, ValueError)
    return isinstance(error, ServerUnavailable) or str(error).startswith(
        _FTP_SERVER_FAULTS
    )


def _split_url(url: str) -> tuple[str, str]:
    if "://" not in url:
        return "file://", url.removeprefix("file:")
    scheme, _, rest = url.partition("://")
    host, _, path = rest.partition("/")
    return f"{scheme}://{host}", f"/{path}"


def _connect(
    origin: str, access: ConnectionConfig
) -> _FtpClient | _HttpClient | _FileSystemClient:
    if origin.startswith("ftp://"):
        return _FtpClient(origin, access)
    if origin.startswith(("http://", "https://")):
        return _HttpClient(origin, access)
    return _FileSystemClient(origin)


def _format_timestamp(moment: datetime) -> str:
    return moment.astimezone(UTC).strftime("%Y%m%d%H%M%S")


class _FtpClient:
    def __init__(self, origin: str, access: ConnectionConfig) -> None:
        address = urlsplit(origin)
        self._client = access.ftp_client()
        self._client.connect(
            address.hostname, address.port or 21, access.timeout_seconds
        )
        self._client.login(*access.logins.get(address.hostname, ()))
        self._client.voidcmd("TYPE I")

    def read(self, path: str, start: int, length: int | None) -> bytes:
        transfer = self._client.transfercmd(f"RETR {path}", start or None)
        with transfer as channel, channel.makefile("rb") as stream:
            data = stream.read(length)
        try:
            self._client.voidresp()
        except ftplib.error_temp:
            # Hanging up at the end of a range looks like a broken transfer to the server.
            if len(data) != length:
                raise
        return data

    def size(self, path: str) -> int:
        return self._client.size(path)

    def modified(self, path: str) -> str:
        return self._client.voidcmd(f"MDTM {path}").split()[-1][:14]

    def close(self) -> None:
        self._client.close()


class _HttpClient:
    def __init__(self, origin: str, access: ConnectionConfig) -> None:
        self._client = access.web_client(origin, access.timeout_seconds)
        self._client.connect()

    def read(self, path: str, start: int, length: int | None) -> bytes:
        last = "" if length is None else start + length - 1
        headers = {"Range": f"bytes={start}-{last}"} if start or length else {}
        response, body = self._ask("GET", path, headers)
        if response.status == HTTPStatus.OK:
            return body[start:][:length]
        return body if response.status == HTTPStatus.PARTIAL_CONTENT else b""

    def size(self, path: str) -> int:
        return int(self._header(path, "Content-Length"))

    def modified(self, path: str) -> str:
        return _format_timestamp(
            parsedate_to_datetime(self._header(path, "Last-Modified"))
        )

    def close(self) -> None:
        self._client.close()

    def _header(self, path: str, name: str) -> str:
        return self._ask("HEAD", path, {})[0].headers.get(name, "")

    def _ask(
        self, method: str, path: str, headers: dict[str, str]
    ) -> tuple[HTTPResponse, bytes]:
        self._client.request(method, quote(path), headers=headers)
        response = self._client.getresponse()
        body = response.read()
        if response.status in (HTTPStatus.NOT_FOUND, HTTPStatus.GONE):
            raise FileNotFoundError(path)
        past_the_end = HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE
        if response.status not in (
            HTTPStatus.OK,
            HTTPStatus.PARTIAL_CONTENT,
            past_the_end,
        ):
            failure = (
                ServerUnavailable if response.status in _HTTP_SERVER_FAULTS else OSError
            )
            raise failure(f"HTTP status {response.status}")
        return response, body


class _FileSystemClient:
    def __init__(self, origin: str) -> None:
        self._system, root = fs.FileSystem.from_uri(f"{origin}/")
        self._root = root.rstrip("/")

    def read(self, path: str, start: int, length: int | None) -> bytes:
        with self._system.open_input_file(self._root + path) as file:
            file.seek(start)
            return file.read(length)

    def size(self, path: str) -> int:
        return self._info(path).size

    def modified(self, path: str) -> str:
        return _format_timestamp(self._info(path).mtime)

    def close(self) -> None:
        """Nothing is held open between reads."""

    def _info(self, path: str) -> fs.FileInfo:
        info = self._system.get_file_info(self._root + path)
        if not info.is_file:
            raise FileNotFoundError(path)
        return info
