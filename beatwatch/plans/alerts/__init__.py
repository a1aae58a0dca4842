"""Jobs that apply alert rules to stored data and maintain the alert stores."""
