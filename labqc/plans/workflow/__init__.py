"""The scheduled workflow: export the database, share the export, and publish the reports."""
