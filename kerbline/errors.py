"""Exceptions raised by kerbline jobs."""


class KerblineError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(KerblineError):
    """A required source, snapshot, manifest or published table is missing."""


class RejectedDataError(KerblineError):
    """The data must not be published because of a failed retrieval, a duplicate key or a failed check."""


class CorruptSnapshotError(KerblineError):
    """A file listed in a snapshot's manifest is missing or fails checksum verification."""


class ChangedSourceError(KerblineError):
    """A job's stored state was built from a different source than its current input."""


class TooManyRowsError(KerblineError):
    """A summary that should be small exceeds its row limit, which suggests a broken source."""
