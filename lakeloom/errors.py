"""Errors raised by loads and merges."""


class LakeError(Exception):
    """Base class of the library's errors."""


class LayerMissingError(LakeError):
    """An incremental job was pointed at a layer that has never been published."""


class MergeConflictError(LakeError):
    """A target row would be matched by more than one source row, so an upsert is ambiguous."""

    def __init__(self, message: str, sample: list | None = None):
        super().__init__(message)
        self.sample = sample or []


class SchemaMismatchError(LakeError):
    """A table's columns or types differ from its declared schema."""


class CommitConflictError(LakeError):
    """Another writer published a layer version first."""
