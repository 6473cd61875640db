"""Jobs that read a data folder and compose operators into results."""
