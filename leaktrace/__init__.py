"""Spark jobs that trace which app or IP address leaked the orders reported in fraud cases."""
