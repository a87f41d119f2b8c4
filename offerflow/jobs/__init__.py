"""Jobs that read from and write to storage. Each can be interrupted at any point and safely rerun."""
