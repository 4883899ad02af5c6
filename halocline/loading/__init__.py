"""The profile store and the batch jobs that load and maintain it."""
