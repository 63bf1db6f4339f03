"""The session and data folders come from the folder above."""
