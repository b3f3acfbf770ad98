"""Report plans composed from the operators: daily facts, rankings, compliance, operations, quality, pipelines."""
