"""Exceptions that callers may want to handle separately."""


class MissingInput(FileNotFoundError):
    """A job's input files or table do not exist."""


class MissingFeatures(ValueError):
    """A table is missing one or more columns required by the model."""


class UnusableIds(ValueError):
    """A table's id column contains nulls or duplicates."""


class BrokenPackage(ValueError):
    """A saved model's tables are incomplete or inconsistent."""


class IdCollision(ValueError):
    """The installation and a database use the same id for different rows."""


class TooManyRemovals(ValueError):
    """More customers were deleted from the application's table than the pull's delete limit allows."""


class NothingToDo(LookupError):
    """A job prerequisite is missing. Reports handle this by returning an empty result."""


class ModelNotFoundError(NothingToDo):
    """No model version is active, or a version has no saved package."""


class NoCustomersError(NothingToDo):
    """No customers are available for training, for evaluation or as background data for explanations."""
