"""Exceptions raised when a job cannot or must not run."""


class PipelineError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(PipelineError):
    """A required dataset, completion marker or model is missing."""


class InvalidPayloadError(PipelineError, ValueError):
    """A job payload is missing a field or does not describe a valid biweek."""


class AlreadyTrainedError(PipelineError):
    """The biweek's ensemble already exists and may be deployed, so it is not overwritten."""


class InvalidArchiveError(PipelineError):
    """A series archive contains a file that cannot be read or mapped to a series."""
