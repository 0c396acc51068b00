"""DataFrame-to-DataFrame operators; lazy, with no actions unless documented."""
