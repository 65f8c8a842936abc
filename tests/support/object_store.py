"""A fake object store file system for tests, backed by the local disk."""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass, field

from nameloom.sources.files import CREATE_IF_ABSENT, HadoopFolder


class FakeObjectStore:
    """Replaces the file system of ``folder``. An upload is only committed or rejected when it is closed.

    The ``before_upload`` hook runs just before a conditional upload is written. The write is then attempted
    up to ``delivery_count`` times to simulate duplicate requests.
    """

    def __init__(
        self,
        folder: HadoopFolder,
        before_upload: Callable[[], object] = lambda: None,
        delivery_count: int = 1,
    ):
        self.disk, folder._system = folder._system, self
        self.meanwhile = before_upload
        self.deliveries = delivery_count
        self.uploaded: list[str] = []

    def __getattr__(self, name: str):
        return getattr(self.disk, name)

    def hasPathCapability(self, path, capability: str) -> bool:
        return capability == CREATE_IF_ABSENT

    def createFile(self, path) -> "_Upload":
        return _Upload(self, path)


@dataclass
class _Upload:
    store: FakeObjectStore
    path: object
    options: dict[str, str] = field(default_factory=dict)
    content: bytes = b""

    def recursive(self) -> "_Upload":
        return self

    def overwrite(self, allowed: bool) -> "_Upload":
        return self

    def must(self, option: str, value: str) -> "_Upload":
        self.options[option] = value
        return self

    def build(self) -> "_Upload":
        return self

    def write(self, content: bytes) -> None:
        self.content += content

    def close(self) -> None:
        if is_conditional := self.options == {CREATE_IF_ABSENT: "true"}:
            self.store.meanwhile()
        for _ in range(self.store.deliveries if is_conditional else 1):
            with closing(
                self.store.disk.create(self.path, not is_conditional)
            ) as stream:
                stream.write(self.content)
            self.store.uploaded.append(self.path.getName())
