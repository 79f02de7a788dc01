"""Campaign timeline reports: contact history and upcoming contacts."""
