"""Writers that keep output folders and catalog tables consistent when a job is interrupted or rerun."""
