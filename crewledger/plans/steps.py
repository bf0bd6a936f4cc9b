"""Thread-safe caching so that each step of a run is computed once, even when concurrent branches depend on it."""

from functools import cached_property
from threading import RLock


class LockedCachedProperty(cached_property):
    """A thread-safe cached property that blocks other threads while the value is being computed."""

    def __get__(self, instance: object, owner: type | None = None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)
