"""The study pipeline, from raw input files to reports, in stages that can be rerun and resumed."""
