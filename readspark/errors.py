"""Exceptions that jobs raise for problems the user can fix."""


class ReadsparkError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class OptionError(ReadsparkError, ValueError):
    """An option is out of range or conflicts with another."""


class InputError(ReadsparkError):
    """An input is missing or invalid."""


class OutputExistsError(ReadsparkError):
    """A job would overwrite existing output."""
