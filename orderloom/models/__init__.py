"""Predictive models. Training and scoring are separate jobs that share only the saved model directory."""


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable training examples. No model is saved."""
