"""Small array routines that tasks apply to one message, one window or one batch of point lists."""
