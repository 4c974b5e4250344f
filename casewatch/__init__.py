"""Track long-running cases from a message log and send reminders for overdue ones."""

__version__ = "0.1.0"
