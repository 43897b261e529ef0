"""Jobs that flatten stored response bodies into rows."""
