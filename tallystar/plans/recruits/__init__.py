"""Score recruits' personality questionnaires on five scales and screen for risk."""
