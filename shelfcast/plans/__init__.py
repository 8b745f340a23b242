"""Jobs that read from and write to shared storage. Each can be rerun and resumed."""
