"""Exceptions raised by the library."""


class VerificationError(RuntimeError):
    """The data written by a load, copy or restore does not match its source."""


class ConcurrentWriteError(RuntimeError):
    """A write was not applied because another writer modified the table concurrently."""
