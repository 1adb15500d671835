"""User-facing exceptions."""


class MissingInputError(LookupError):
    """Raised when a required dataset, model, scaler or finished run is missing or incomplete."""
