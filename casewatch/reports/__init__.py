"""Read-only reports on the log, the state tables and sent reminders."""
