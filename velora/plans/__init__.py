"""End-to-end jobs: the catalogue of named queries over a table folder, report jobs with their own
input and output locations, and command-line entry points."""
