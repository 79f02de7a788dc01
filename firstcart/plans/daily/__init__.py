"""The daily job and its dry runs, which write to a scratch folder."""
