"""Exception types that callers may want to handle separately."""


class LendsparkError(Exception):
    """Base class for all lendspark exceptions."""


class MissingTableError(LendsparkError):
    """Raised when a required table is missing from the job's data directory."""


class MissingModelError(LendsparkError):
    """Raised when the requested model is missing or only partially saved."""


class EmptyFeatureError(LendsparkError):
    """Raised when a feature has no usable values in the training data."""

    def __init__(self, feature: str):
        super().__init__(f"feature {feature!r} has no value to learn from")
        self.feature = feature


class MalformedFileError(LendsparkError):
    """Raised when a malformed line is read in strict mode."""

    def __init__(self, file_name: str, line_no: int, reason: str):
        super().__init__(f"{file_name}, line {line_no}: {reason}")
        self.file_name = file_name
        self.line_no = line_no


class FitError(LendsparkError):
    """Raised when a model cannot be fitted to the training data."""


class ResumeError(LendsparkError):
    """Raised when a stream cannot resume from its directory with the given settings."""


class SizeLimitError(LendsparkError):
    """Raised when an object that must fit in a single process, such as a model, exceeds its size limit."""
