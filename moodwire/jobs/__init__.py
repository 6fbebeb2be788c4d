"""Jobs that read from input paths and write to output paths. Each is also a CLI subcommand."""
