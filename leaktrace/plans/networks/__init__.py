"""Graph analysis of the links between source IPs, accounts, sellers and apps."""
