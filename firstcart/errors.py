"""Exceptions that fail a job on invalid input before it can publish incorrect results."""


class CampaignError(Exception):
    """Base class for the library's exceptions."""


class OfferSheetError(CampaignError):
    """The offer sheet is unreadable, or its step labels are incomplete or ambiguous."""


class MissingRegistryError(CampaignError):
    """A job that does not enroll customers was started before the registry existed."""


class SchemaError(CampaignError):
    """A table is missing a declared column, or the column has the wrong data type."""


class FolderError(CampaignError):
    """A folder is not configured or is not safe to write to."""
