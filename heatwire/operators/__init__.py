"""DataFrame-to-DataFrame operators over keyed measurements."""
