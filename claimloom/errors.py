"""Exception raised for invalid data that must not be loaded or stored."""


class ValidationError(ValueError):
    """Input failed validation. `check` names the failed rule, `columns` the offending columns."""

    def __init__(self, message: str, check: str, columns: tuple[str, ...] = ()):
        super().__init__(message)
        self.check = check
        self.columns = columns
