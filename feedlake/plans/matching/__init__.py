"""Entity resolution jobs that find, validate and extend the links between the providers' teams."""
