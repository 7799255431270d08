"""Command-line interface with one subcommand per batch or streaming job."""
