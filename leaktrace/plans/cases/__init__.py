"""Case order jobs: evidence export, seller case rate screening and case count nowcasting."""
