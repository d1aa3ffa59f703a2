"""Reports for analysts, dashboards and match coverage."""
