"""Jobs that write: archiving, store merges, consumer resume, scheduled KPIs."""
