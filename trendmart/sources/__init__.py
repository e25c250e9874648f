"""Sources and sinks: table folders, the staging area and the landing of responses."""
